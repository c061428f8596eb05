-- Adds `output` to the rows of `inputs`, which have `model_name` and the scaled list `x`.
WITH RECURSIVE
layers AS (
    SELECT model_name, 1 AS layer, kernel_1 AS kernel, bias_1 AS bias FROM forecast_models
    UNION ALL SELECT model_name, 2, kernel_2, bias_2 FROM forecast_models
    UNION ALL SELECT model_name, 3, kernel_3, bias_3 FROM forecast_models
),
units AS MATERIALIZED (
    SELECT model_name, layer, u,
           [w[u] FOR w IN kernel] AS wi, bias[u] AS bi,
           [w[2 * n + u] FOR w IN kernel] AS wc, bias[2 * n + u] AS bc,
           [w[3 * n + u] FOR w IN kernel] AS wo, bias[3 * n + u] AS bo
    FROM (SELECT *, len(bias) // 4 AS n, unnest(range(1, len(bias) // 4 + 1)) AS u FROM layers)
),
states AS (
    SELECT DISTINCT model_name, x, 0 AS layer, x AS h FROM inputs WHERE list_count(x) = 3
    UNION ALL
    SELECT s.model_name, s.x, g.layer,
           list(tanh(tanh(list_dot_product(h, wc) + bc) / (1 + exp(-list_dot_product(h, wi) - bi)))
                / (1 + exp(-list_dot_product(h, wo) - bo)) ORDER BY u)
    FROM states s JOIN units g ON g.model_name = s.model_name AND g.layer = s.layer + 1
    GROUP BY s.model_name, s.x, g.layer
)
SELECT inputs.*, output
FROM inputs LEFT JOIN (
    SELECT model_name, x, list_dot_product(h, dense_kernel) + dense_bias AS output
    FROM (SELECT * FROM states WHERE layer = 3) JOIN forecast_models USING (model_name)
) USING (model_name, x)
