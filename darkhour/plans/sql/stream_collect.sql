-- uses: collect_pass
SELECT * FROM collect_pass
