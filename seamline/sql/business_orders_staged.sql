-- Second order feed: newest row per order, delivery dates from its JSON, buyer notes left out.
with kept as (
    select * from business_orders
    qualify row_number() over (
        partition by ORDERID
        order by cast(_LOADED_AT as timestamptz) desc, try_cast(UPDATEDATE as timestamptz) desc nulls last,
                 _SOURCE_FILE desc) = 1
),
parsed as (
    select *, case when json_valid(DELIVERY) then DELIVERY end as d from kept
)
select ORDERID as order_id,
       PROGRAMTYPE as program_type,
       STATUS as order_status_coarse,
       SUBSTATUS as order_substatus,
       case lower(trim(CANCELREQUESTED)) when 'true' then true when 'false' then false end as is_cancel_requested,
       try_cast(CREATIONDATE as timestamptz) at time zone 'UTC' as ordered_at,
       try_cast(UPDATEDATE as timestamptz) at time zone 'UTC' as order_updated_at,
       PAYMENTTYPE as payment_type,
       PAYMENTMETHOD as payment_method,
       case lower(trim(FAKE)) when 'true' then true when 'false' then false end as is_test_order,
       json_extract_string(d, '$.type') as delivery_type,
       try_cast(json_extract_string(d, '$.dates.fromDate') as date) as delivery_from_date,
       coalesce(try_cast(json_extract_string(d, '$.dates.toDate') as date),
                try_cast(json_extract_string(d, '$.dates.fromDate') as date)) as delivery_to_date,
       try_cast(json_extract_string(d, '$.dates.realDeliveryDate') as date) as real_delivery_date
from parsed
