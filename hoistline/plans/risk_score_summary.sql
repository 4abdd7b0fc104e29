-- Count, mean and population deviation of the risk scores.
SELECT count(risk_score) AS scored, avg(risk_score) AS mean, stddev_pop(risk_score) AS std
FROM compliance_orders
