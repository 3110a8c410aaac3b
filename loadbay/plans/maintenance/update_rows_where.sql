SELECT * REPLACE (translate(trim(order_status, ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                  AS order_status)
FROM warehouse_orders
