-- uses: county_edges
SELECT DISTINCT one.fips, other.fips AS neighbour
FROM county_edges one
JOIN county_edges other ON one.ax = other.ax AND one.ay = other.ay AND one.fips <> other.fips
