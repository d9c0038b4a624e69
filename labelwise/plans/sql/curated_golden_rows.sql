SELECT example_id, split, text, category, 'golden' AS source,
       CAST(1.0 AS DOUBLE) AS sample_weight, false AS is_misclassified
FROM golden_examples
