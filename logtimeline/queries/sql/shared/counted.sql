-- The messages that the default chart counts.
SELECT * FROM retained WHERE spared AND series IN ('requests', 'responses')
