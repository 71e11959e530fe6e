SELECT meio_de_transporte_principal, qtd_viagens,
    qtd_viagens / sum(qtd_viagens) OVER () AS trip_share
FROM gold_transport_modes
