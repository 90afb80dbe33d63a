"""Models trained on the job history to quote and plan jobs that have not run yet."""
