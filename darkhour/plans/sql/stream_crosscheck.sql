-- uses: crosscheck_by_county
SELECT fips, n_pairs, n_missed, n_false, flag_agreement, coverage_ratio FROM crosscheck_by_county
