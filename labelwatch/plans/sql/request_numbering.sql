SELECT row_number() OVER (ORDER BY path) AS request_id, path FROM image_files
