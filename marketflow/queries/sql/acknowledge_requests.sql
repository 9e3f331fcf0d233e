-- uses: submission_receiver_job
SELECT * EXCLUDE (destination) FROM submission_receiver_job
