-- uses: profile_deliveries
FROM profile_deliveries WHERE dt = (SELECT max(dt) FROM worker_profile)
