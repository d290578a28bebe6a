SELECT transaction_id AS doc_id,
       to_json({'customerId': customer_id, 'transactionId': transaction_id,
                'transactionDate': epoch_ms(transaction_date), 'productId': product_id,
                'productName': product_name, 'productCategory': product_category,
                'productPrice': product_price, 'productQuantity': product_quantity,
                'productBrand': product_brand, 'currency': currency, 'paymentMethod': payment_method,
                'totalAmount': total_amount})::VARCHAR AS source_json
FROM latest
UNION ALL
SELECT doc_id, source_json FROM index_docs WHERE doc_id NOT IN (SELECT transaction_id FROM latest)
