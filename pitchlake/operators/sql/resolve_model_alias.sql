-- One version per (model, alias): latest created, ties to the larger version text.
with aliased as (select *, unnest(aliases) as alias from model_versions),
ranked as (select *, row_number() over (partition by model_name, alias order by created_at desc, model_version desc) as rn
           from aliased)
select model_name, alias, model_version, created_at, ordered_inputs, target from ranked where rn = 1
