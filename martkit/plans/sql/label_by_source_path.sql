-- Brand of each distinct export file by ordered, case-sensitive substring rules.
SELECT source_path,
       CASE WHEN contains(source_path, 'xxx') THEN 'type1' WHEN contains(source_path, 'yyy') THEN 'type2'
            WHEN contains(source_path, 'zzz') THEN 'type3' END AS brand
FROM (SELECT DISTINCT source_path FROM profile_lines)
