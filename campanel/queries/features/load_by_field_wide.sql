-- uses: field_share_grid
SELECT * FROM (SELECT code_year, bfoe, eftsl FROM field_share_grid)
PIVOT (sum(eftsl) FOR bfoe IN (
    'nat_phys_sci', 'info_tech', 'engineering', 'arch_build', 'agri_env', 'health', 'education',
    'mge_com', 'soc_cult', 'creat_art', 'food_hosp', 'mixed', 'non_award'
))
