WITH forecast AS ${forecast_normalize}, measures AS (
    SELECT *, 'Division DSO-DSO-' AS code, 'MANUAL' AS calc_name FROM ${days_sales}
    UNION ALL
    SELECT *, 'REP_DPO', 'REP_DPO' FROM ${days_payables}
)
SELECT code, oru, mru, fiscal_year, period_no, type_period, 'BPC_MGMK' AS sources,
       'RoFo(006.2024)' AS data_type, 'EUR' AS currency, 'VAL' AS type_of_calc, calc_name,
       dso * 1e6 AS amount
FROM measures
