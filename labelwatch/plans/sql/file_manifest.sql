WITH vis AS (SELECT * FROM image_files
             WHERE length > 0 AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[_.]'))
SELECT path FROM vis
