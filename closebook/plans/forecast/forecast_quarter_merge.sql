WITH forecast AS ${published_forecast}, scenario AS (SELECT 'BPC_RoFo(004.2024)')
SELECT * FROM ${merged_quarters}
