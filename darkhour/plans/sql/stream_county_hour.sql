-- uses: county_hour_labels
SELECT * FROM county_hour_labels
