WITH loads AS (
    SELECT table_name, name, loaded_at, row_count, row_count - value AS unusable
    FROM (
        UNPIVOT (
            SELECT 'viagem' AS table_name, ingested_at AS loaded_at, count(*) AS row_count,
                count(COLUMNS(*))
            FROM typed_trips GROUP BY loaded_at
            UNION ALL BY NAME
            SELECT 'pagamento' AS table_name, ingested_at AS loaded_at, count(*) AS row_count,
                count(COLUMNS(*))
            FROM typed_payments GROUP BY loaded_at
            UNION ALL BY NAME
            SELECT 'passagem' AS table_name, ingested_at AS loaded_at, count(*) AS row_count,
                count(COLUMNS(*))
            FROM typed_tickets GROUP BY loaded_at
            UNION ALL BY NAME
            SELECT 'trecho' AS table_name, ingested_at AS loaded_at, count(*) AS row_count,
                count(COLUMNS(*))
            FROM typed_legs GROUP BY loaded_at
        ) ON COLUMNS('^valor|^taxa|data|^hora|urgente|numero_diarias')
    )
),
compared AS (
    SELECT this.*, sum(earlier.row_count) AS earlier_rows, sum(earlier.unusable) AS earlier_bad,
        (this.unusable + earlier_bad) / (this.row_count + earlier_rows) AS pooled
    FROM loads AS this
    LEFT JOIN loads AS earlier
        ON earlier.table_name = this.table_name AND earlier.name = this.name
        AND earlier.loaded_at < this.loaded_at
    GROUP BY this.table_name, this.name, this.loaded_at, this.row_count, this.unusable
)
SELECT table_name, name AS column_name, loaded_at AS ingested_at, row_count,
    unusable / row_count AS unusable_share,
    earlier_bad / earlier_rows AS earlier_share,
    (unusable_share - earlier_share)
        / nullif(sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / earlier_rows)), 0) AS z_score,
    coalesce(z_score > 4, false) AS drifted
FROM compared
