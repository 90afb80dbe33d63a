SELECT * FROM {{parsed_jobs}} WHERE scheduler = 'torque'
