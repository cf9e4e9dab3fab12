WITH forecast AS ${published_forecast}
SELECT * FROM ${days_payables}
