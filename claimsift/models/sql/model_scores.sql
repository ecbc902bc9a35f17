-- For every model and feature list that occurs: the score, the base value and each feature's part.
-- uses: model_inputs
WITH RECURSIVE walk AS (
    SELECT features, tree_id, 1 AS node, -1 AS feature, node_value[1] AS credit,
           if(left_child[1] < 0, node_value[1], 0) AS leaf_value
    FROM (SELECT DISTINCT features FROM model_inputs), model_trees
    UNION ALL
    SELECT features, tree_id, child, split_feature[node], node_value[child] - node_value[node],
           if(left_child[child] < 0, node_value[child], 0)
    FROM (
        SELECT *, 1 + if(features[split_feature[node] + 1] < split_value[node],
                         left_child[node], right_child[node]) AS child
        FROM walk JOIN model_trees USING (tree_id)
        WHERE left_child[node] >= 0
    )
)
SELECT model_name, features, 1 / (1 + exp(-sum(leaf_value))) AS fraud_score,
       sum(if(feature = -1, credit, 0)) AS base_value,
       sum(if(feature = 0, credit, 0)) AS from_amount,
       sum(if(feature = 1, credit, 0)) AS from_deductible,
       sum(if(feature = 2, credit, 0)) AS from_duration,
       sum(if(feature = 3, credit, 0)) AS from_los,
       sum(if(feature = 4, credit, 0)) AS from_age,
       sum(if(feature = 5, credit, 0)) AS from_chronic,
       model_name = (SELECT min(model_name) FROM model_trees) AS in_use
FROM walk JOIN model_trees USING (tree_id)
GROUP BY model_name, features
