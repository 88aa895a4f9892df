SELECT * FROM recleaned
