-- uses: landed_files
FROM landed_files
