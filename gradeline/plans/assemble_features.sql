-- Four measures as a float array, in fixed order.
SELECT sample_id,
       [sepal_length::FLOAT, sepal_width::FLOAT, petal_length::FLOAT, petal_width::FLOAT] AS features
FROM flower_samples
