-- Every licence with its inspections, if any.
SELECT l.*, s.inspection_id, s.inspection_date, s.inspection_type, s.inspection_outcome
FROM licences l LEFT JOIN inspections s ON l.device_id = s.device_id
