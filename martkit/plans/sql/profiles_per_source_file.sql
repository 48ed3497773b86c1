-- Per export file: lines, blank lines, corrupt lines, parsed records, and its brand.
SELECT source_path,
       CASE WHEN contains(source_path, 'xxx') THEN 'type1' WHEN contains(source_path, 'yyy') THEN 'type2'
            WHEN contains(source_path, 'zzz') THEN 'type3' END AS brand,
       count(*) AS n_lines, count(*) FILTER (WHERE shape = 'blank') AS n_blank,
       count(*) FILTER (WHERE shape = 'corrupt') AS n_corrupt, CAST(sum(n_records) AS BIGINT) AS n_records
FROM (${profile_line_shapes}) GROUP BY source_path
