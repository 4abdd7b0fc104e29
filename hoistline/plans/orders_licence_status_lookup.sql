-- Each order with its device's licence status.
SELECT o.order_id, o.device_id, l.licence_status
FROM compliance_orders o LEFT JOIN licences l ON o.device_id = l.device_id
