SELECT cluster_name, col0, col1, col2, col3 FROM {{log_lines}} WHERE scheduler = 'sge'
