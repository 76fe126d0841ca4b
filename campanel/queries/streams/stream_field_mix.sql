-- uses: field_mix_profile
SELECT * FROM field_mix_profile
