SELECT transaction_id AS doc_id,
       to_json({'customerId': customer_id, 'transactionId': transaction_id,
                'transactionDate': epoch_ms(CAST(transaction_date AS TIMESTAMP)), 'productId': product_id,
                'productName': product_name, 'productCategory': product_category,
                'productPrice': coalesce(product_price, 0.0), 'productQuantity': coalesce(product_quantity, 0),
                'productBrand': product_brand, 'currency': currency, 'paymentMethod': payment_method,
                'totalAmount': coalesce(total_amount, 0.0)})::VARCHAR AS doc
FROM stored_transactions
