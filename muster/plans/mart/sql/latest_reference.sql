-- uses: reference_deliveries
FROM reference_deliveries WHERE is_latest
