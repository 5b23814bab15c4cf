-- Versioned account history, last record of a file winning.
SELECT * FROM silver_acc
