-- Receipts, conversions, opens, control group and profiles per campaign variation.
SELECT api_campaign_id, variation_name, count(*) AS n_received, count(*) FILTER (WHERE converted) AS n_converted,
       count(*) FILTER (WHERE opened_email) AS n_opened_email, count(*) FILTER (WHERE in_control) AS n_in_control,
       count(DISTINCT external_id) AS n_profiles
FROM (${campaign_engagement_flat}) GROUP BY api_campaign_id, variation_name
