WITH means AS (
    SELECT
        feature,
        avg(abs(contribution)) AS mean_abs_contribution,
        min(base_value) AS base_value,
        count(*) AS n_rows
    FROM $forecast_contributions
    GROUP BY feature
)
SELECT
    feature,
    row_number() OVER (ORDER BY mean_abs_contribution DESC, feature_no)::INT AS rank,
    mean_abs_contribution,
    mean_abs_contribution / nullif(max(mean_abs_contribution) OVER (), 0) AS relative_score,
    base_value,
    n_rows
FROM means
JOIN model_features USING (feature)
QUALIFY rank <= 20
