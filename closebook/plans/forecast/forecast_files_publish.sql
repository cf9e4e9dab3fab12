WITH forecast_extract AS MATERIALIZED ${forecast_csv_load}
FROM ${forecast_load}
