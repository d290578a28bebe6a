WITH g AS (
    SELECT transaction_id, count(*) AS versions,
           arg_min(msg_offset, (msg_offset, topic_partition)) AS first_offset,
           arg_max(msg_offset, (msg_offset, topic_partition)) AS last_offset,
           arg_min({'c': customer_id, 'd': transaction_date, 'pi': product_id, 'pn': product_name,
                    'pc': product_category, 'pp': product_price, 'pq': product_quantity, 'pb': product_brand,
                    'cu': currency, 'pm': payment_method, 'ta': total_amount}, (msg_offset, topic_partition)) AS f,
           arg_max({'c': customer_id, 'd': transaction_date, 'pi': product_id, 'pn': product_name,
                    'pc': product_category, 'pp': product_price, 'pq': product_quantity, 'pb': product_brand,
                    'cu': currency, 'pm': payment_method, 'ta': total_amount}, (msg_offset, topic_partition)) AS l
    FROM accepted GROUP BY transaction_id HAVING count(*) >= 2
)
SELECT transaction_id, versions, first_offset, last_offset,
       list_filter([
           CASE WHEN f.cu IS DISTINCT FROM l.cu THEN 'currency' END,
           CASE WHEN f.c IS DISTINCT FROM l.c THEN 'customer_id' END,
           CASE WHEN f.pm IS DISTINCT FROM l.pm THEN 'payment_method' END,
           CASE WHEN f.pb IS DISTINCT FROM l.pb THEN 'product_brand' END,
           CASE WHEN f.pc IS DISTINCT FROM l.pc THEN 'product_category' END,
           CASE WHEN f.pi IS DISTINCT FROM l.pi THEN 'product_id' END,
           CASE WHEN f.pn IS DISTINCT FROM l.pn THEN 'product_name' END,
           CASE WHEN f.pp IS DISTINCT FROM l.pp THEN 'product_price' END,
           CASE WHEN f.pq IS DISTINCT FROM l.pq THEN 'product_quantity' END,
           CASE WHEN f.ta IS DISTINCT FROM l.ta THEN 'total_amount' END,
           CASE WHEN f.d IS DISTINCT FROM l.d THEN 'transaction_date' END
       ], lambda x: x IS NOT NULL) AS changed_fields
FROM g
