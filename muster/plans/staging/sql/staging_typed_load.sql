-- uses: typed_positions
SELECT * EXCLUDE (dt) FROM typed_positions WHERE dt = DATE '2026-02-13'
