SELECT line_id, nodes, num_cpus, num_gpus, gpu_type FROM {{torque_jobs}}
