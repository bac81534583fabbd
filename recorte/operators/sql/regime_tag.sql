SELECT *, 'novo_caged' AS regime_caged FROM caged_movimentacao
