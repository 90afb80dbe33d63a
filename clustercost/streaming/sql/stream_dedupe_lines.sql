SELECT DISTINCT cluster_name, col0, col2, col3 FROM torque_log WHERE col1 = 'E'
