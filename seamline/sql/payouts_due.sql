-- Orders whose payments and refunds without a payout don't cancel out.
with latest as (
    select * from orders_stats
    qualify row_number() over (partition by ID order by cast(_LOADED_AT as timestamptz) desc, _SOURCE_FILE desc) = 1
),
pays as (
    select ID as order_id, STATUS as order_status, PAYMENTTYPE as payment_type,
           json_extract(PAYMENTS, '$[' || i || ']') as p
    from latest, range(cast(coalesce(json_array_length(PAYMENTS), 0) as bigint)) as t(i)
    where coalesce(lower(trim(FAKE)), '') <> 'true'
),
signed as (
    select order_id, order_status, payment_type,
           json_extract_string(p, '$.paymentOrder.id') is null as is_open,
           try_cast(json_extract_string(p, '$.date') as date) as payment_date,
           coalesce(abs(try_cast(json_extract_string(p, '$.total') as decimal(18, 2))), 0)
               * case json_extract_string(p, '$.type') when 'PAYMENT' then 1 when 'REFUND' then -1 else 0 end as amount
    from pays
)
select order_id, order_status, payment_type,
       cast(sum(amount) as decimal(28, 2)) as net_paid,
       cast(coalesce(sum(amount) filter (not is_open), 0) as decimal(28, 2)) as amount_settled,
       cast(sum(amount) filter (is_open) as decimal(28, 2)) as amount_due,
       min(payment_date) filter (is_open) as waiting_since
from signed
group by order_id, order_status, payment_type
having sum(amount) filter (is_open) <> 0
