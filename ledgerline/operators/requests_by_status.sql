-- Open and closed requests, latest requested first.
SELECT * FROM service_requests WHERE request_status IN ('Open', 'Closed')
ORDER BY request_status, date_requested DESC
