-- Every quote to price, with the mean of its predictions in one file.
SELECT test_set.id, avg(if(cost < 0, 0, cost)) AS cost
FROM test_set
LEFT JOIN prediction_files AS run ON run.id = test_set.id AND file_name = 'results/run_d.csv'
GROUP BY ALL
