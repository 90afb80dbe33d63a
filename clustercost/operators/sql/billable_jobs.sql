-- The job history with the exact decimals that its floats stand for.
SELECT *, walltime_hrs::DOUBLE::DECIMAL(20, 3) AS hours, hours * node_ct AS instance_hours
FROM job_history
