-- Three labels for every priced quote, and the price that each maps back to.
WITH priced AS (
    SELECT row_no, quantity, CASE WHEN cost >= 0 THEN cost END AS cost FROM train_set
)
SELECT
    row_no,
    ln(1 + cost) AS log_label,
    cost ** (1 / 16) AS root_label,
    cost / nullif(quantity, 0) AS unit_label,
    cost AS from_log,
    cost AS from_root,
    CASE WHEN quantity <> 0 THEN cost END AS from_unit
FROM priced
