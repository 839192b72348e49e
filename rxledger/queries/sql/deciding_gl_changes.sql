-- The last valid change of each cell.
-- uses: valid_gl_changes
SELECT * FROM valid_gl_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY brand_id, country_id, gl_month)
