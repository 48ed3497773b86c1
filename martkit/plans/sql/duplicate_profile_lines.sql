-- Non-blank line texts occurring in at least two rows.
SELECT line, count(*) AS n_copies, count(DISTINCT source_path) AS n_files, min(line_id) AS first_line_id
FROM profile_lines WHERE NOT regexp_full_match(line, '\s*')
GROUP BY line HAVING count(*) >= 2
