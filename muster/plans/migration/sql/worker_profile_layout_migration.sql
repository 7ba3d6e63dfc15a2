SELECT load_seq, dt, worker_id, worker_wid, date_of_birth, gender, race_ethnicity, generation, indigenous,
       legal_first_name, last_name, preferred_full_name, primary_work_email_address,
       NULL::VARCHAR AS address_line_1, NULL::VARCHAR AS address_line_2,
       home_addres_postal_code AS home_address_postal_code,
       home_address_city, home_address_country, preferred_language, admin_fte
FROM worker_profile
