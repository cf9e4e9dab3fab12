WITH lines AS (
    SELECT l.*, m.mapped_to AS kpi_key, m.factor AS value_scale,
           MAP {'Actual': 'Actual', 'AOP': 'TGT', 'RoFo(004.2024)': 'FC',
                'RoFo(006.2024)': 'WorkFC'}[data_type] AS scenario
    FROM ledger_lines l
    JOIN master_codes m ON m.list_name = 'team_kpi' AND m.code = coalesce(
        if(fsi_06 = 'TS100MONTHLYRESTRUCTURING', 'Adjustments_Restructuring', NULL),
        if(fsi_key = '262134' AND fa_key = '2000', 'Amortization_Intangible_FA', NULL), ri_01)
    WHERE is_co = 'YYY' AND p_bg IN ('BS9001', 'BS9002', 'BS9003') AND fiscal_year >= 2023
      AND scenario IS NOT NULL AND (scenario <> 'Actual' OR fiscal_year <> 2024 OR period_no <= 5)
), by_product AS (
    SELECT *, unnest(range(3)) AS product_level, unnest([NULL, p_bg, p_bu]) AS product FROM lines
), by_market AS (
    SELECT *, unnest(range(7)) AS market_level,
           unnest(['L00100', r_mg, r_market, r_country, r_subgroup, r_market, r_market]) AS market,
           unnest([[], [], [], [], [], [team], [team, subteam]]) AS teams
    FROM by_product
)
SELECT kpi_key, value_scale, scenario AS data_type, fiscal_year, period_no,
       coalesce(product, 'PD0100') AS mru, market AS oru,
       nullif(array_to_string(teams, '_'), '') AS comm_team,
       sum(value_k_eur) AS value_k_eur, sum(value_k_usd) AS value_k_usd
FROM by_market
WHERE product_level + market_level > 0 AND NOT regexp_matches(market, '^([0-9]|L1)')
  AND len([name FOR name IN teams IF name <> '']) = len(teams)
GROUP BY kpi_key, value_scale, scenario, fiscal_year, period_no, product_level, product,
         market_level, market, teams
