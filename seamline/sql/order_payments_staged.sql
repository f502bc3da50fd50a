-- Buyer payments and refunds of the newest version of each order, with the payout reference.
with latest as (
    select * from orders_stats
    qualify row_number() over (partition by ID order by cast(_LOADED_AT as timestamptz) desc, _SOURCE_FILE desc) = 1
),
pays as (
    select ID as order_id, json_extract(PAYMENTS, '$[' || i || ']') as p
    from latest, range(cast(coalesce(json_array_length(PAYMENTS), 0) as bigint)) as t(i)
)
select order_id,
       json_extract_string(p, '$.id') as payment_id,
       json_extract_string(p, '$.type') as payment_type,
       json_extract_string(p, '$.source') as payment_source,
       try_cast(json_extract_string(p, '$.total') as decimal(18, 2)) as amount,
       try_cast(json_extract_string(p, '$.date') as date) as payment_date,
       json_extract_string(p, '$.paymentOrder.id') as payout_id,
       try_cast(json_extract_string(p, '$.paymentOrder.date') as date) as payout_date
from pays
