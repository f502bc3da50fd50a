-- Per order: coupon, cashback and delivery subsidies, deductions negative, zeros when there are none.
with latest as (
    select * from orders_stats
    qualify row_number() over (partition by ID order by cast(_LOADED_AT as timestamptz) desc, _SOURCE_FILE desc) = 1
),
subs as (
    select ID as order_id,
           json_extract_string(SUBSIDIES, '$[' || i || '].type') as kind,
           json_extract_string(SUBSIDIES, '$[' || i || '].operationType') as op,
           try_cast(json_extract_string(SUBSIDIES, '$[' || i || '].amount') as decimal(18, 2)) as amount
    from latest, range(cast(coalesce(json_array_length(SUBSIDIES), 0) as bigint)) as t(i)
),
signed as (
    select order_id, kind, case when op = 'DEDUCTION' then -amount else amount end as amount from subs
)
select l.ID as order_id,
       cast(coalesce(sum(case when s.kind = 'SUBSIDY' then s.amount end), 0) as decimal(28, 2)) as subsidy_coupons,
       cast(coalesce(sum(case when s.kind = 'CASHBACK' then s.amount end), 0) as decimal(28, 2)) as subsidy_cashback,
       cast(coalesce(sum(case when s.kind = 'DELIVERY' then s.amount end), 0) as decimal(28, 2)) as subsidy_delivery
from latest as l
left join signed as s on s.order_id = l.ID
group by l.ID
