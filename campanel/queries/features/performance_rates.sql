-- uses: rates_outer_alignment
SELECT * EXCLUDE (n_series) FROM rates_outer_alignment WHERE ref_year > 2012
