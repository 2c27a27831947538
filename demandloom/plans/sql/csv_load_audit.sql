SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'accepted') AS n_accepted,
    count(*) FILTER (status = 'rejected') AS n_rejected,
    n_accepted - count(DISTINCT (sku_id, warehouse, demand_date)) FILTER (status = 'accepted')
        AS n_repeated,
    min(demand_date) FILTER (status = 'accepted') AS first_date,
    max(demand_date) FILTER (status = 'accepted') AS last_date,
    coalesce(sum(demand_units) FILTER (status = 'accepted'), 0)::BIGINT AS total_demand
FROM $classified_lines
GROUP BY file_name
