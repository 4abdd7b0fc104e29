-- Each (alteration type, request status) pair with its request count.
SELECT alteration_type, request_status, count(*) AS requests FROM alterations
WHERE alteration_type IS NOT NULL AND request_status IS NOT NULL GROUP BY 1, 2
