-- Commission entries of the newest version of each order, with their 0-based position.
with latest as (
    select * from orders_stats
    qualify row_number() over (partition by ID order by cast(_LOADED_AT as timestamptz) desc, _SOURCE_FILE desc) = 1
),
fees as (
    select ID as order_id, i as fee_index, json_extract(COMMISSIONS, '$[' || i || ']') as f
    from latest, range(cast(coalesce(json_array_length(COMMISSIONS), 0) as bigint)) as t(i)
)
select order_id,
       cast(fee_index as integer) as fee_index,
       json_extract_string(f, '$.type') as fee_type,
       try_cast(json_extract_string(f, '$.actual') as decimal(18, 2)) as amount
from fees
