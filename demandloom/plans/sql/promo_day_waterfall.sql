WITH chosen AS (
    SELECT demand_date, sku_id, warehouse, demand_units AS actual
    FROM $holdout_features
    ORDER BY if(promotion = 1, demand_units, NULL) DESC NULLS LAST, sku_id, warehouse, demand_date
    LIMIT 1
),
steps AS (
    SELECT
        least(c.rank, 15) AS rank,
        if(c.rank < 15, c.feature, 'other') AS feature,
        sum(contribution) AS contribution,
        demand_date, sku_id, warehouse, actual,
        greatest(raw_pred, 0) AS predicted,
        base_value
    FROM $ranked_contributions AS c
    JOIN chosen USING (demand_date, sku_id, warehouse)
    GROUP BY ALL
)
SELECT
    rank,
    feature,
    contribution,
    base_value + sum(contribution) OVER (ORDER BY rank) AS running_total,
    demand_date, sku_id, warehouse, actual, predicted, base_value
FROM steps
