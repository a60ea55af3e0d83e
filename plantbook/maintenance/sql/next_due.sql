-- uses: due_times
SELECT task_id, title, next_due_at FROM due_times
