-- Per order line with events: refused and returned units, their defect parts, latest dates, returned stock type.
with latest as (
    select * from orders_stats
    qualify row_number() over (partition by ID order by cast(_LOADED_AT as timestamptz) desc, _SOURCE_FILE desc) = 1
),
lines as (
    select ID as order_id, i as line_index, json_extract(ITEMS, '$[' || i || '].details') as details
    from latest, range(cast(coalesce(json_array_length(ITEMS), 0) as bigint)) as t(i)
),
events as (
    select order_id, line_index,
           json_extract_string(details, '$[' || j || '].itemStatus') as event_type,
           coalesce(try_cast(try_cast(json_extract_string(details, '$[' || j || '].itemCount') as decimal(38, 6)) as integer), 0) as units,
           try_cast(json_extract_string(details, '$[' || j || '].updateDate') as date) as event_date,
           json_extract_string(details, '$[' || j || '].stockType') as stock_type
    from lines, range(cast(coalesce(json_array_length(details), 0) as bigint)) as t(j)
)
select order_id,
       cast(line_index as integer) as line_index,
       cast(sum(case when event_type = 'REJECTED' then units else 0 end) as bigint) as units_rejected,
       cast(sum(case when event_type = 'RETURNED' then units else 0 end) as bigint) as units_returned,
       cast(sum(case when event_type = 'REJECTED' and stock_type = 'DEFECT' then units else 0 end) as bigint) as units_rejected_defect,
       cast(sum(case when event_type = 'RETURNED' and stock_type = 'DEFECT' then units else 0 end) as bigint) as units_returned_defect,
       max(case when event_type = 'REJECTED' then event_date end) as rejected_date,
       max(case when event_type = 'RETURNED' then event_date end) as returned_date,
       max(case when event_type = 'RETURNED' then stock_type end) as returned_stock_type
from events
group by order_id, line_index
