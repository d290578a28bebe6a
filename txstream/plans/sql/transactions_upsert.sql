SELECT * FROM merged_transactions
