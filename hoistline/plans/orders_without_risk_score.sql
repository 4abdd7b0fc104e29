-- Orders without a risk score.
SELECT * FROM compliance_orders WHERE risk_score IS NULL
