-- uses: due_times
SELECT task_id, last_done_at, next_due_at FROM due_times
