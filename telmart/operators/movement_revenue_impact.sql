-- Revenue change of each plan change, net of its discount.
SELECT movement_id, customer_id, movement_type,
       cast(cast(new_value AS decimal(10,2)) - cast(previous_value AS decimal(10,2))
            - cast(applied_discount AS decimal(10,2)) AS decimal(12,2)) AS revenue_impact
FROM fact_movement
