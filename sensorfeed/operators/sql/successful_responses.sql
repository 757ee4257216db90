-- Poll responses with HTTP status exactly 200.
SELECT snapshot_id, endpoint_id, url, polled_at, status, body, error FROM poll_responses WHERE status = 200
