-- uses: cadence_gaps
SELECT * FROM cadence_gaps
