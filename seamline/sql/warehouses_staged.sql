-- Last-seen row per warehouse id with address and coordinates; current when in the newest pull.
with typed as (
    select try_cast(try_cast(trim(ID) as decimal(38, 6)) as integer) as warehouse_id,
           NAME as warehouse_name,
           ADDRESS,
           try_cast(SNAPSHOT_DATE as date) as last_seen_date,
           cast(_LOADED_AT as timestamptz) as loaded
    from warehouses
),
kept as (
    select * from typed
    qualify row_number() over (partition by warehouse_id order by last_seen_date desc nulls last, loaded desc) = 1
)
select warehouse_id, warehouse_name,
       json_extract_string(ADDRESS, '$.city') as city,
       json_extract_string(ADDRESS, '$.street') as street,
       try_cast(trim(json_extract_string(ADDRESS, '$.gps.latitude')) as double) as latitude,
       try_cast(trim(json_extract_string(ADDRESS, '$.gps.longitude')) as double) as longitude,
       last_seen_date,
       last_seen_date = (select max(try_cast(SNAPSHOT_DATE as date)) from warehouses) as is_current
from kept
