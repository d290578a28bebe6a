SELECT encode(transaction_id) AS msg_key,
       encode(to_json({'customerId': customer_id, 'transactionId': transaction_id,
                       'transactionDate': strftime(CAST(transaction_date AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%f+0000'),
                       'productId': product_id, 'productName': product_name, 'productCategory': product_category,
                       'productPrice': product_price, 'productQuantity': product_quantity,
                       'productBrand': product_brand, 'currency': currency, 'paymentMethod': payment_method,
                       'totalAmount': total_amount})::VARCHAR) AS msg_value
FROM stored_transactions
